-- Dispute rate of labelled complaints per company and the company's share of labelled rows.
WITH l AS (SELECT * FROM complaint_records WHERE consumer_disputed IN ('Yes', 'No')),
g AS (SELECT company, count(*) AS n_labelled, count(*) FILTER (WHERE consumer_disputed = 'Yes') AS n_disputed FROM l GROUP BY company)
SELECT company, CAST(n_labelled AS BIGINT) AS n_labelled, CAST(n_disputed AS BIGINT) AS n_disputed,
       CAST(n_disputed AS DOUBLE) / n_labelled AS dispute_rate,
       CAST(n_labelled AS DOUBLE) / sum(n_labelled) OVER () AS share_of_labelled
FROM g
