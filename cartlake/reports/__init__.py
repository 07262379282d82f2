"""Business reports on revenue, customers, products, reviews, deliveries and geography."""
