-- Each letter of the types stands for one field: text or date, bigint, int or price.
SELECT table_name, folder, string_split(header, ',') AS spelled,
       string_split(lower(header), ',') AS expected, types
FROM (VALUES
    ('sales', 'Sales %', 'tttbbbii',
     'OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,OrderLineItem,'
     || 'OrderQuantity'),
    ('returns', 'Returns', 'tbbi', 'ReturnDate,TerritoryKey,ProductKey,ReturnQuantity'),
    ('products', 'Products', 'bbtttttttpp',
     'ProductKey,ProductSubcategoryKey,ProductSKU,ProductName,ModelName,ProductDescription,'
     || 'ProductColor,ProductSize,ProductStyle,ProductCost,ProductPrice'),
    ('subcategories', 'Product Subcategories', 'btb',
     'ProductSubcategoryKey,SubcategoryName,ProductCategoryKey'),
    ('categories', 'Product Categories', 'bt', 'ProductCategoryKey,CategoryName'),
    ('customers', 'Customers', 'bttttttttittt',
     'CustomerKey,Prefix,FirstName,LastName,BirthDate,MaritalStatus,Gender,EmailAddress,'
     || 'AnnualIncome,TotalChildren,EducationLevel,Occupation,HomeOwner'),
    ('territories', 'Territories', 'bttt', 'SalesTerritoryKey,Region,Country,Continent'),
    ('calendar', 'Calendar', 't', 'Date')
) AS datasets(table_name, folder, types, header)
