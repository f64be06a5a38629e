SELECT reply_id, campaign_id, fetched_at, cents / 100 AS live_spend FROM {{reply_cents}}
