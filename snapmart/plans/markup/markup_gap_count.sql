SELECT count(DISTINCT discipline_code) AS disciplines FROM intake_gaps
