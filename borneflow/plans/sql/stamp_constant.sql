SELECT *, 'Paris' AS consolidated_commune FROM paris_points
