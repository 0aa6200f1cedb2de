WITH made AS (
    SELECT
        account_id,
        CAST(answered_at AS DATE) AS request_date,
        attempt,
        status_code,
        count(*) OVER (
            PARTITION BY account_id, CAST(answered_at AS DATE) ORDER BY epoch_us(answered_at)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS within_minute
    FROM api_responses JOIN fetch_runs USING (run_id)
)
SELECT
    account_id,
    request_date,
    count(*) AS requests,
    count(*) FILTER (status_code = 200) AS succeeded,
    count(*) FILTER (status_code = 429) AS rate_limited,
    count(*) FILTER (status_code = 504) AS timed_out,
    count(*) FILTER (status_code IS NULL OR status_code NOT IN (200, 429, 504)) AS other_errors,
    CAST(sum(if(status_code = 429 AND attempt BETWEEN 1 AND 3, [4, 8, 16][attempt], 0)) AS BIGINT)
        AS backoff_seconds,
    max(within_minute) AS peak_requests
FROM made
GROUP BY ALL
