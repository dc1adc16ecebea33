"""Sales, inventory and movement reports, report requests, and the queue that writes reports to the archive."""
