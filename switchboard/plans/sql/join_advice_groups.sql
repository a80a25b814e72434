-- Advice group of the member centre called and of the agent's own member centre.
WITH a AS (
  SELECT c.contactid, c.attributes_formember, ag.ref_okta_member
  FROM ctr_legs c LEFT JOIN agents ag ON c.agent_username IS NOT DISTINCT FROM ag.okta_id
)
SELECT a.contactid, a.ref_okta_member, g1.member_group AS ref_formember_advicegroup,
       g2.member_group AS ref_okta_advicegroup
FROM a
LEFT JOIN advice_groups g1 ON a.attributes_formember IS NOT DISTINCT FROM g1.member_aws
LEFT JOIN advice_groups g2 ON a.ref_okta_member IS NOT DISTINCT FROM g2.member_aws
