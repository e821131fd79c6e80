"""Jobs that keep a workspace's tables up to date. Each can be rerun after a failure."""
