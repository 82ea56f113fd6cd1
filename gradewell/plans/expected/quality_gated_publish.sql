SELECT
    batch_id,
    count(*) AS n_rows,
    count(*) - count(DISTINCT version) + sum(faults)::BIGINT AS issues,
    round(greatest(0, 100 * (n_rows - issues) / n_rows)::DECIMAL(38, 9), 2)::DOUBLE AS quality_score,
    CASE WHEN quality_score >= 98 THEN 'ALTA CALIDAD' WHEN quality_score >= 95 THEN 'BUENA CALIDAD'
         WHEN quality_score >= 90 THEN 'CALIDAD ACEPTABLE' ELSE 'CALIDAD BAJA' END AS quality_label,
    quality_score >= 90 AS published
FROM ${checked_raw_rows}
GROUP BY batch_id
