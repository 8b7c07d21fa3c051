"""Job seeker engagement: cohorts, clicks on titles and monthly occupation metrics."""
