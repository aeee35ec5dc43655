-- However the period is cut into windows, the snapshots are those of a single run.
select * from ${ltv_per_user}
