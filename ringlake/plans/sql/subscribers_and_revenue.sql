SELECT active_subscribers, monthly_revenue AS monthly_recurring_revenue FROM {{customer_kpis}}
