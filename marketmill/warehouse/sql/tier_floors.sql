FROM (VALUES
    (-999999999999999999.99, 'Bronze'), (0, 'Inactive'), (0.01, 'Bronze'),
    (1000, 'Silver'), (10000, 'Gold'), (50000, 'Platinum')
) floors (least_revenue, tier)
