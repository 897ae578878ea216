-- Each flag spelling under the four gate predicates.
SELECT flag,
       contains(coalesce(flag, 'INACTIVE'), 'INACTIVE') AS open_contains,
       flag IS DISTINCT FROM 'ACTIVE' AS open_exact_active,
       coalesce(flag = 'INACTIVE', false) AS open_exact_inactive,
       lower(flag) <> 'active' AS open_ignore_case
FROM (SELECT DISTINCT flag FROM flag_log)
