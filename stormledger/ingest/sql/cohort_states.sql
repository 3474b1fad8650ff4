-- The states under study, with the wider region of each.
SELECT *
FROM (VALUES
    ('ALABAMA', 'AL', 'dixie'), ('ARKANSAS', 'AR', 'dixie'), ('COLORADO', 'CO', 'tornado'),
    ('GEORGIA', 'GA', 'dixie'), ('IOWA', 'IA', 'tornado'), ('KANSAS', 'KS', 'tornado'),
    ('LOUISIANA', 'LA', 'dixie'), ('MISSISSIPPI', 'MS', 'dixie'), ('NEBRASKA', 'NE', 'tornado'),
    ('OKLAHOMA', 'OK', 'tornado'), ('SOUTH DAKOTA', 'SD', 'tornado'), ('TENNESSEE', 'TN', 'dixie'),
    ('TEXAS', 'TX', 'tornado')
) AS states (full_name, code, cohort)
