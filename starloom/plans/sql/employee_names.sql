SELECT EmployeeKey, FirstName || ' ' || LastName AS EmployeeName FROM dim_employees
