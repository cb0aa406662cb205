"""DataFrame-in, DataFrame-out jobs over feeds, the master, the change log and market bars."""
