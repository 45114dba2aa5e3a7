"""Install cohort metrics: acquisition cost, revenue and first-session progression."""
