SELECT payment_id, order_id, paid_at,
       if(hour(paid_at) < 13 AND isodow(start) <= 5 AND start NOT IN (SELECT day FROM holidays), start, ahead.day)
           AS dispatch_date
FROM all_payments JOIN {{business_days_ahead}} ahead ON start = paid_at::DATE AND nth = 1
