SELECT * FROM workloads
