SELECT *, 'kept' AS merge_action FROM brz_orders ANTI JOIN newest_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at), if(order_id IN (SELECT order_id FROM brz_orders), 'updated', 'inserted')
FROM newest_updates
