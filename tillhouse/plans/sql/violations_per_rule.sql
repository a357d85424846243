SELECT rule, count(*) AS violations
FROM (
    SELECT rule FROM {{dq_unique_keys}}
    UNION ALL SELECT rule FROM {{dq_foreign_keys}}
    UNION ALL SELECT rule FROM {{dq_domains}}
    UNION ALL SELECT rule FROM {{dq_address_single_owner}}
    UNION ALL SELECT rule FROM {{dq_line_amounts}}
    UNION ALL SELECT rule FROM {{dq_order_amounts}}
    UNION ALL SELECT rule FROM {{dq_channel_and_shipping}}
    UNION ALL SELECT rule FROM {{dq_order_states}}
    UNION ALL SELECT rule FROM {{dq_payments}}
    UNION ALL SELECT rule FROM {{dq_shipment_fields}}
    UNION ALL SELECT rule FROM {{dq_time_bounds}}
    UNION ALL SELECT rule FROM {{dq_created_before_use}}
    UNION ALL SELECT rule FROM {{dq_order_within_session}}
    UNION ALL SELECT rule FROM {{dq_survey_after_fulfilment}}
    UNION ALL SELECT rule FROM {{dq_inactive_customers}}
)
GROUP BY rule
