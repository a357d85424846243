WITH places AS (
    SELECT address_id, city, province, postal_code FROM addresses LEFT JOIN province_keys USING (province_id)
)
SELECT store_key, store_id, name, city, province, postal_code
FROM store JOIN store_keys USING (store_id) LEFT JOIN places USING (address_id)
