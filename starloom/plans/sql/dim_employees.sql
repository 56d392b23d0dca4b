SELECT * FROM dim_employees
