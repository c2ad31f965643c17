"""DataFrame -> DataFrame operators of the feed: file checks, row checks,
dataset checks, refinement into silver, gold aggregates and audits.

No operator here runs an action or writes; they only declare plans, so
Catalyst can prune columns, push filters into the scans and pick joins.
"""
