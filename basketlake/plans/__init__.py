"""Jobs that connect operators to storage, with steps ordered so a job can be safely interrupted and rerun."""
