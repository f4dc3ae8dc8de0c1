SELECT id,
       count(*) FILTER (WHERE night AND delta > 45) AS rising,
       count(*) FILTER (WHERE night AND abs(delta) > 45) AS either_way
FROM worn_sequence GROUP BY id
