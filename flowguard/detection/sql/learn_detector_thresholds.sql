-- uses: judged_groups
WITH scores AS (
    SELECT anomaly_type, if(eligible, score, NULL) AS min_score,
           count(*) FILTER (attack_flows > 0) AS attacks,
           count(*) FILTER (attack_flows = 0) AS harmless
    FROM judged_groups
    GROUP BY ALL
), outcomes AS (
    SELECT anomaly_type, min_score,
           (sum(attacks) OVER at_least)::BIGINT AS tp,
           (sum(harmless) OVER at_least)::BIGINT AS fp,
           (sum(attacks) OVER (PARTITION BY anomaly_type))::BIGINT - tp AS fn
    FROM scores
    WINDOW at_least AS (PARTITION BY anomaly_type ORDER BY min_score DESC NULLS LAST)
)
SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1
FROM outcomes
WHERE min_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY anomaly_type ORDER BY f1 DESC, min_score DESC) = 1
