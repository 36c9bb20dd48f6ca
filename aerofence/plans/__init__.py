"""Jobs with side effects: catalog tables, snapshot publishing, zone and border loads."""
