"""Writers for workbooks and stored tables. They add or replace whole files, and never delete any."""
