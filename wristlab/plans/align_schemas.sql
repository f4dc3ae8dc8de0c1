SELECT column_name AS "column",
       column_name = 'sii' OR column_name IN (SELECT column_name FROM information_schema.columns
                                              WHERE table_name = 'participants_test') AS kept
FROM information_schema.columns WHERE table_name = 'participants'
