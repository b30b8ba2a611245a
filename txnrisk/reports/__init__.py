"""Reports over the scored table and the event topic."""
