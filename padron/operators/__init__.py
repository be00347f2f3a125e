"""DataFrame operators shared by the census jobs. None requires an entire group to fit in a single task."""
