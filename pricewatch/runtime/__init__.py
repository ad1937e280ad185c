"""What jobs need from the cluster they run on: the session, shared storage, and the sizes of DataFrames."""
