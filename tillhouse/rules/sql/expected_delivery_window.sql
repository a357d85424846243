WITH ahead AS {{business_days_ahead}},
routes AS (
    SELECT shipment_id, shipped_at::DATE AS d,
           CASE WHEN channel_id = 2 THEN if(origin.province_id = destination.province_id, [1, 2], [2, 4])
                WHEN destination.city IN ('Velmurra', 'Tarquilo', 'Ondaresa') THEN [1, 2]
                WHEN destination.province_id = 1 THEN [2, 3]
                WHEN destination.city IN ('Brandovia', 'Quelmira', 'Sorvanto', 'Halduvia', 'Mirtazo') THEN [2, 4]
                ELSE [3, 5] END AS transit,
           CASE WHEN d BETWEEN '2024-07-01' AND '2024-08-31' THEN [2, 5]
                WHEN d BETWEEN '2024-05-13' AND '2024-05-15' OR d BETWEEN '2024-11-04' AND '2024-11-06'
                  OR d BETWEEN '2025-05-12' AND '2025-05-14' OR (month(d) = 12 AND day(d) BETWEEN 10 AND 24) THEN [1, 2]
                ELSE [0, 0] END AS delay
    FROM all_shipments
    JOIN all_orders USING (order_id)
    LEFT JOIN store USING (store_id)
    LEFT JOIN addresses origin ON origin.address_id = store.address_id
    LEFT JOIN addresses destination ON destination.address_id = shipping_address_id
    WHERE shipped_at IS NOT NULL AND channel_id IN (1, 2)
)
SELECT shipment_id, earliest.day AS earliest_date, latest.day AS latest_date
FROM routes
JOIN ahead earliest ON earliest.start = d AND earliest.nth = transit[1] + delay[1]
JOIN ahead latest ON latest.start = d AND latest.nth = transit[2] + delay[2]
