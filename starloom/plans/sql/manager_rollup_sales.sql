SELECT d.member AS EmployeeID, d.Depth, s.TeamSize, t.TeamSales, COALESCE(t.TeamOrders, 0) AS TeamOrders
FROM (SELECT member, CAST(MAX(steps) AS INTEGER) AS Depth FROM (
        WITH RECURSIVE chain(member, ancestor, steps) AS (
          SELECT EmployeeID, EmployeeID, 0 FROM employee_master
          UNION ALL
          SELECT c.member, e.ReportsTo, c.steps + 1 FROM chain c JOIN employee_master e ON e.EmployeeID = c.ancestor
          JOIN employee_master b ON b.EmployeeID = e.ReportsTo WHERE c.steps < (SELECT COUNT(*) FROM employee_master))
        SELECT * FROM chain) x GROUP BY member) d
JOIN (SELECT ancestor, COUNT(DISTINCT member) AS TeamSize FROM (
        WITH RECURSIVE chain(member, ancestor, steps) AS (
          SELECT EmployeeID, EmployeeID, 0 FROM employee_master
          UNION ALL
          SELECT c.member, e.ReportsTo, c.steps + 1 FROM chain c JOIN employee_master e ON e.EmployeeID = c.ancestor
          JOIN employee_master b ON b.EmployeeID = e.ReportsTo WHERE c.steps < (SELECT COUNT(*) FROM employee_master))
        SELECT * FROM chain) y GROUP BY ancestor) s ON s.ancestor = d.member
LEFT JOIN (SELECT z.ancestor, SUM(f.SalesAmount) AS TeamSales, COUNT(DISTINCT f.OrderID) AS TeamOrders
           FROM (SELECT DISTINCT member, ancestor FROM (
                   WITH RECURSIVE chain(member, ancestor, steps) AS (
                     SELECT EmployeeID, EmployeeID, 0 FROM employee_master
                     UNION ALL
                     SELECT c.member, e.ReportsTo, c.steps + 1 FROM chain c JOIN employee_master e ON e.EmployeeID = c.ancestor
                     JOIN employee_master b ON b.EmployeeID = e.ReportsTo WHERE c.steps < (SELECT COUNT(*) FROM employee_master))
                   SELECT * FROM chain) q) z
           JOIN fact f ON f.EmployeeID = z.member GROUP BY z.ancestor) t ON t.ancestor = d.member
