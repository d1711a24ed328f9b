WITH changes AS {{ranked_subscription_changes}}, states AS (
    SELECT m.subscription_id, m.effective_at AS moment,
        CASE WHEN op = 'U' THEN [customer_id, plan_id, status] END AS state
    FROM (SELECT DISTINCT subscription_id, effective_at FROM changes) m
    JOIN changes c ON c.subscription_id = m.subscription_id AND c.effective_at <= m.effective_at
    QUALIFY precedence = min(precedence) OVER (PARTITION BY m.subscription_id, m.effective_at)
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY subscription_id ORDER BY moment)
)
SELECT subscription_id, moment AS valid_from,
    lead(moment) OVER (PARTITION BY subscription_id ORDER BY moment) AS valid_to,
    state[1] AS customer_id, state[2] AS plan_id, state[3] AS status
FROM turns
QUALIFY state IS NOT NULL
