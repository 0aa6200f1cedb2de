-- Uses: ticket_lifetimes
WITH endings AS (
    SELECT
        CAST(ceil(date_diff('microsecond', received_utc, coalesce(done_utc, changed_at)) / 60e6) AS BIGINT)
            AS minute_no,
        count(done_utc) AS finished,
        count(*) FILTER (done_utc IS NULL) AS censored
    FROM ticket_lifetimes
    WHERE coalesce(done_utc, changed_at) >= received_utc
    GROUP BY ALL
),
risks AS (
    SELECT *, CAST(sum(finished + censored) OVER (ORDER BY minute_no DESC) AS BIGINT) AS at_risk FROM endings
)
SELECT
    minute_no, at_risk, finished, censored,
    product(1 - finished / at_risk) OVER (ORDER BY minute_no) AS still_waiting
FROM risks
