"""Business reports: order lists, rankings, breakdowns and trends."""
