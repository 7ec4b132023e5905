-- uses: parsed_flows
SELECT label, "count", ((20000 * "count" + total) // (2 * total)) / 100 AS pct
FROM (SELECT label, count(*) AS "count", sum(count(*)) OVER () AS total
      FROM parsed_flows
      GROUP BY label)
