-- Worn samples in long form: one row per (sample, channel) with its position.
SELECT id, pos, 'x' AS channel, x AS v FROM worn_sequence
UNION ALL SELECT id, pos, 'y', y FROM worn_sequence
UNION ALL SELECT id, pos, 'z', z FROM worn_sequence
UNION ALL SELECT id, pos, 'enmo', enmo FROM worn_sequence
UNION ALL SELECT id, pos, 'anglez', anglez FROM worn_sequence
