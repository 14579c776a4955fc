SELECT * EXCLUDE (total_orders, items_sold) FROM fct_daily_sales WHERE net_revenue > gross_revenue
