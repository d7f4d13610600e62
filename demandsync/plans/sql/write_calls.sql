SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299, false) AS ok FROM responses
