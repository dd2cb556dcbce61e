SELECT DISTINCT * FROM route
