"""Column expressions: text, numbers, dates and survey-prompt cleaning."""
