SELECT *, if(status = 'completed', total_amount, 0) AS net_amount FROM stg_orders
