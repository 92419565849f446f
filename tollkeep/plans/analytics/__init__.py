"""Payment, revenue, rating and customer analytics beyond the three published reports."""
