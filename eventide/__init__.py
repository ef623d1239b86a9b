"""Event-time clickstream analytics and order/payment reconciliation on Apache Spark."""
