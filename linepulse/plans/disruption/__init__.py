"""Impact of service alerts on routes, stop calls and lateness."""
