-- Agent name, member centre and office per call; null keys match null keys.
SELECT c.contactid, c.agent_username, a.ref_okta_advisername, a.ref_okta_member, a.ref_okta_office
FROM ctr_legs c LEFT JOIN agents a ON c.agent_username IS NOT DISTINCT FROM a.okta_id
