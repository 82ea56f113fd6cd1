SELECT
    ingest_seq,
    csat AS customer_satisfaction,
    CASE WHEN kept.customer_satisfaction IS NOT NULL THEN 'observed' WHEN group_median IS NOT NULL THEN 'group'
         WHEN csat IS NOT NULL THEN 'global' ELSE 'none' END AS fill_source
FROM ${screened_rows} AS kept
