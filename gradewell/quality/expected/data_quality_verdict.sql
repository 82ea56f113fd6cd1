SELECT
    count(*) AS n_rows,
    count(*) - count(DISTINCT version) AS full_duplicates,
    coalesce(sum(null_cells), 0)::BIGINT AS missing_cells,
    full_duplicates + coalesce(sum(faults), 0)::BIGINT AS issues,
    round(greatest(0, 100 * (n_rows - issues) / nullif(n_rows, 0))::DECIMAL(38, 9), 2)::DOUBLE AS quality_score,
    CASE WHEN quality_score >= 98 THEN 'ALTA CALIDAD' WHEN quality_score >= 95 THEN 'BUENA CALIDAD'
         WHEN quality_score >= 90 THEN 'CALIDAD ACEPTABLE' ELSE 'CALIDAD BAJA' END AS quality_label
FROM ${checked_raw_rows}
