-- Agents and members copied unchecked into one published snapshot.
SELECT 'agents' AS lookup, okta_id AS key, ref_okta_advisername AS name, ref_okta_member AS extra,
       ref_okta_office AS place, upload_date
FROM agents
UNION ALL
SELECT 'members', member_aws, ref_lss_fullname, ref_lss_shortname, CAST(NULL AS VARCHAR), upload_date
FROM members
