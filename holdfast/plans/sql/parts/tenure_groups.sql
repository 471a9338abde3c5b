FROM (VALUES ('New (0-12mo)', 0, 12), ('Established (13-36mo)', 13, 36), ('Loyal (37-60mo)', 37, 60),
             ('Veteran (60mo+)', 61, 72)) AS groups(tenure_group, first_month, last_month)
