"""Plans that combine operators into jobs, and the only code that runs actions.

``feed.FeedBatch`` declares the checked, flagged and de-duplicated view of a
set of deliveries. ``warehouse`` writes and replaces layer partitions, and
``daily`` holds the loads, rebuilds and repairs a data team runs.
"""
