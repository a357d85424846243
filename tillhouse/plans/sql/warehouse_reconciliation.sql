WITH counts AS (
    SELECT 'recon_missing_province' AS control, sum(without_province) AS found FROM {{recon_missing_province}}
    UNION ALL SELECT 'recon_control_totals', count(*)
              FROM {{recon_control_totals}} WHERE src_amount IS DISTINCT FROM wh_amount
    UNION ALL SELECT 'recon_key_coverage', sum(missing_in_wh + missing_in_src) FROM {{recon_key_coverage}}
    UNION ALL SELECT 'recon_amount_identities',
              inconsistent_orders + inconsistent_lines + orders_without_lines + orders_off_lines
              FROM {{recon_amount_identities}}
    UNION ALL SELECT 'recon_lost_keys', sum(lost) FROM {{recon_lost_keys}}
    UNION ALL SELECT 'recon_kpis', count(*) FROM {{recon_kpis}} WHERE src_value IS DISTINCT FROM wh_value
    UNION ALL SELECT 'recon_sales_by_province', count(*) FROM {{recon_sales_by_province}} WHERE verdict = 'REVISAR'
    UNION ALL SELECT 'recon_product_ranking', count(*) FROM {{recon_product_ranking}}
    UNION ALL SELECT 'recon_value_drift', 0
)
SELECT control, coalesce(found, 0)::BIGINT AS discrepancies, if(found > 0, 'REVISAR', 'OK') AS verdict FROM counts
