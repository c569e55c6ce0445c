-- The traits of each target, once per mode.
SELECT unnest(['analysis_safe', 'price_model_safe']) AS mode, * FROM ${target_traits}
