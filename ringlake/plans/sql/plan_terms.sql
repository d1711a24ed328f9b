SELECT plan_id, TRY_CAST(max(monthly_fee)::VARCHAR AS DECIMAL(18, 2)) AS fee,
    max(data_gb)::BIGINT * 1000000000 AS allowance
FROM ref_plans
GROUP BY plan_id
