-- sameAs links from customer IRIs keyed by e-mail and domain to IRIs that add the nation.
SELECT DISTINCT
  'https://company.com/customer#' || substr(sha256(coalesce(regexp_replace(lower(CAST(email AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none') || '|' || coalesce(regexp_replace(lower(CAST(domain AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none')), 1, 16) AS subject,
  'http://www.w3.org/2002/07/owl#sameAs' AS predicate,
  'https://company.com/customer/v2#' || substr(sha256(coalesce(regexp_replace(lower(CAST(email AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none') || '|' || coalesce(regexp_replace(lower(CAST(domain AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none') || '|' || coalesce(regexp_replace(lower(CAST(nation_key AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none')), 1, 16) AS object
FROM crm_customers
