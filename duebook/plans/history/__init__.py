"""Historical metrics reconstructed from due dates and payment dates.

Unlike the snapshot, these results are point-in-time: an instalment is open until the day it is
paid. Waivers, billing months and contract closures are ignored. All functions take `instalments`
as returned by `duebook.sources.ledger.filter_scheduled_instalments`.
"""
