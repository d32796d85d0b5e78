-- Typed application rows: one per landing row, nothing filtered.
SELECT
    CAST(SK_ID_CURR AS BIGINT) AS user_id,
    CAST(TARGET AS BIGINT) AS target,
    NAME_CONTRACT_TYPE AS contract_type,
    CODE_GENDER AS gender,
    CASE FLAG_OWN_CAR WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS owns_car,
    CASE FLAG_OWN_REALTY WHEN 'Y' THEN TRUE WHEN 'N' THEN FALSE END AS owns_realty,
    CAST(CNT_CHILDREN AS BIGINT) AS num_children,
    CAST(CNT_FAM_MEMBERS AS BIGINT) AS num_family_members,
    CAST(AMT_INCOME_TOTAL AS DOUBLE) AS annual_income,
    CAST(AMT_CREDIT AS DOUBLE) AS credit_amount,
    CAST(AMT_ANNUITY AS DOUBLE) AS loan_annuity,
    CAST(AMT_GOODS_PRICE AS DOUBLE) AS goods_price,
    NAME_INCOME_TYPE AS income_type,
    NAME_EDUCATION_TYPE AS education_type,
    NAME_FAMILY_STATUS AS family_status,
    NAME_HOUSING_TYPE AS housing_type,
    CAST(abs(DAYS_BIRTH) AS DOUBLE) / 365.25 AS age_years,
    CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE CAST(abs(DAYS_EMPLOYED) AS DOUBLE) / 365.25 END AS years_employed,
    CAST(DAYS_REGISTRATION AS BIGINT) AS days_since_registration,
    CAST(DAYS_ID_PUBLISH AS BIGINT) AS days_since_id_publish,
    FLAG_MOBIL <> 0 AS has_mobile,
    FLAG_EMP_PHONE <> 0 AS has_work_phone,
    FLAG_WORK_PHONE <> 0 AS has_home_phone,
    FLAG_CONT_MOBILE <> 0 AS mobile_reachable,
    FLAG_EMAIL <> 0 AS has_email,
    OCCUPATION_TYPE AS occupation_type,
    CAST(REGION_RATING_CLIENT AS BIGINT) AS region_rating,
    CAST(REGION_RATING_CLIENT_W_CITY AS BIGINT) AS region_rating_with_city,
    CAST(REG_REGION_NOT_LIVE_REGION AS BIGINT) AS region_live_mismatch,
    CAST(REG_REGION_NOT_WORK_REGION AS BIGINT) AS region_work_mismatch,
    CAST(LIVE_REGION_NOT_WORK_REGION AS BIGINT) AS live_work_mismatch,
    CAST(REG_CITY_NOT_LIVE_CITY AS BIGINT) AS city_live_mismatch,
    CAST(REG_CITY_NOT_WORK_CITY AS BIGINT) AS city_work_mismatch,
    CAST(LIVE_CITY_NOT_WORK_CITY AS BIGINT) AS city_work_live_mismatch,
    ORGANIZATION_TYPE AS organization_type,
    TRY_CAST(trim(EXT_SOURCE_1) AS DOUBLE) AS ext_source_1,
    TRY_CAST(trim(EXT_SOURCE_2) AS DOUBLE) AS ext_source_2,
    TRY_CAST(trim(EXT_SOURCE_3) AS DOUBLE) AS ext_source_3,
    WEEKDAY_APPR_PROCESS_START AS application_weekday,
    CAST(HOUR_APPR_PROCESS_START AS BIGINT) AS application_hour,
    CAST(coalesce(AMT_REQ_CREDIT_BUREAU_HOUR, 0) AS BIGINT) AS bureau_inquiries_hour,
    CAST(coalesce(AMT_REQ_CREDIT_BUREAU_DAY, 0) AS BIGINT) AS bureau_inquiries_day,
    CAST(coalesce(AMT_REQ_CREDIT_BUREAU_WEEK, 0) AS BIGINT) AS bureau_inquiries_week,
    CAST(coalesce(AMT_REQ_CREDIT_BUREAU_MON, 0) AS BIGINT) AS bureau_inquiries_month,
    CAST(coalesce(AMT_REQ_CREDIT_BUREAU_QRT, 0) AS BIGINT) AS bureau_inquiries_quarter,
    CAST(coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, 0) AS BIGINT) AS bureau_inquiries_year,
    FLAG_DOCUMENT_3 <> 0 AS doc_3_provided,
    FLAG_DOCUMENT_6 <> 0 AS doc_6_provided,
    FLAG_DOCUMENT_8 <> 0 AS doc_8_provided,
    current_timestamp AS stg_processed_at
FROM application_train
