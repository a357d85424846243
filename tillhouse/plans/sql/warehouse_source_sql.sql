SELECT coalesce(s.order_id, w.order_id) AS order_id,
       CASE WHEN w.order_id IS NULL THEN 'missing_in_wh' WHEN s.order_id IS NULL THEN 'missing_in_src'
            ELSE 'differs' END AS finding,
       s.order_date::DATE AS src_day, w.day AS wh_day, s.customer_id AS src_customer_id,
       if(w.customer_key IS NULL, NULL, w.customer_id) AS wh_customer_id, s.status AS src_status, w.status AS wh_status,
       s.total_amount AS src_total, w.total_amount AS wh_total
FROM {{current_orders}} s FULL JOIN loaded_orders w ON s.order_id = w.order_id
WHERE finding <> 'differs' OR src_day IS DISTINCT FROM wh_day OR src_customer_id IS DISTINCT FROM wh_customer_id
   OR src_status IS DISTINCT FROM wh_status OR src_total IS DISTINCT FROM wh_total
