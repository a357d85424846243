SELECT period, channel, unnest(['Detractores', 'Pasivos', 'Promotores']) AS segment,
       unnest([detractors, passives, promoters]) AS responses,
       unnest([pct_detractors, pct_passives, pct_promoters]) AS pct
FROM {{mart_nps_periods}} m WHERE m.responses > 0
