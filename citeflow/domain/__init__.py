"""Business logic for tickets, officers and owners, as DataFrame transformations shared by the jobs."""
