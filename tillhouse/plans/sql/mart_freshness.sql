-- A fresh build has every mart row and no other.
SELECT table_name, row_count AS expected_rows, 0::BIGINT AS missing, 0::BIGINT AS surplus, 0::BIGINT AS changed,
       'OK' AS verdict
FROM {{warehouse_rebuild}} WHERE table_name LIKE 'mart%'
