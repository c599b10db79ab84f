SELECT * FROM ${stage_revenue}
