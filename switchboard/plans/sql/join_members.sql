-- Full and short member-centre name per call; lookup rows without a code are dropped.
SELECT c.contactid, c.attributes_formember, m.ref_lss_fullname, m.ref_lss_shortname
FROM ctr_legs c
LEFT JOIN (SELECT * FROM members WHERE member_aws IS NOT NULL) m ON c.attributes_formember = m.member_aws
