-- One 0/1 column per ChannelId and PricingStrategy category of this table.
SELECT TransactionId, CAST(coalesce(ChannelId = 'ChannelId_1', false) AS INTEGER) AS ChannelId_1, CAST(coalesce(ChannelId = 'ChannelId_2', false) AS INTEGER) AS ChannelId_2, CAST(coalesce(ChannelId = 'ChannelId_3', false) AS INTEGER) AS ChannelId_3, CAST(coalesce(ChannelId = 'ChannelId_5', false) AS INTEGER) AS ChannelId_5, CAST(coalesce(PricingStrategy = 0, false) AS INTEGER) AS PricingStrategy_0, CAST(coalesce(PricingStrategy = 1, false) AS INTEGER) AS PricingStrategy_1, CAST(coalesce(PricingStrategy = 2, false) AS INTEGER) AS PricingStrategy_2, CAST(coalesce(PricingStrategy = 4, false) AS INTEGER) AS PricingStrategy_4 FROM transactions
