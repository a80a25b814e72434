"""Customer journeys: contacts that belong together through the ids that they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.operators.components import connected_components

LINKS = ("initialcontactid", "nextcontactid", "previouscontactid")


def link_contact_journeys(legs: DataFrame) -> DataFrame:
    """Each contact with its journey: ``contactid``, ``journey_id``, ``contacts``, ``missing``.

    Contacts belong to one journey when a chain of initial, next and previous ids joins them, in either direction and
    also through ids that were never exported. ``journey_id`` is the journey's least id, ``contacts`` counts its
    exported contacts and ``missing`` the ids that no leg has. Null and empty ids link nothing.
    """
    named = lambda name: F.when(F.col(name) != "", F.col(name))
    contacts = legs.select(named("contactid").alias("contactid")).dropna().distinct()
    edges = legs.select(named("contactid").alias("a"), F.explode(F.array(*map(named, LINKS))).alias("b"))
    roots = connected_components(edges.dropna())
    # Every id with its journey: those with links, and contacts without any.
    ids = roots.join(contacts, roots["node"] == contacts["contactid"], "full").select(
        F.coalesce("root", "contactid").alias("journey_id"), "contactid")
    sizes = ids.groupBy("journey_id").agg(
        F.count("contactid").alias("contacts"), F.count(F.when(F.col("contactid").isNull(), 1)).alias("missing"))
    return ids.dropna(subset=["contactid"]).join(sizes, "journey_id").select("contactid", "journey_id", "contacts", "missing")
