"""Semantic model defining the order metrics shared across reports."""

from martworks.operators.metrics import Count, Ratio, SemanticModel, Simple, Sum

ORDER_MODEL = SemanticModel(
    entities=["order_id", "customer_id"],
    dimensions=["status"],
    time_dimension="order_date",
    measures={
        "order_count": Count("order_id"),
        "order_gross_amount": Sum("total_amount"),
        "order_completed_amount": Sum("if(status = 'completed', total_amount, 0)"),
    },
    metrics={
        "total_orders": Simple("order_count", "Orders of any status"),
        "gross_amount": Simple("order_gross_amount", "Value of orders of any status"),
        "net_sales_revenue": Simple(
            "order_completed_amount", "Value of completed orders"
        ),
        "average_order_value": Ratio(
            "net_sales_revenue", "total_orders", "Net revenue per order of any status"
        ),
    },
)
